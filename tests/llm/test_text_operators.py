"""Text operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from time import monotonic

import numpy as np
import pytest
from pyspark.sql import functions as F

from monokey.llm import bpe, decontaminate, extract, neardup, pii, rules, shards, suffixtree
from monokey.llm.blocks import blocks, layout
from monokey.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts: null, empty, one word, copies, near copies, repeats, one very long."""
    random = Random(3)
    text = lambda n: " ".join("".join(random.choices(["th", "an", "ö", "er", "re"], k=random.randint(1, 3))) for _ in range(n))
    base, other = text(120), text(300)
    edited = [re.sub(r"\S+", "Edit", base, count=k) for k in (1, 2, 4)]
    lines = "one line\nanother line\none line\n\n one line"
    return [None, "", " \n\t", "word", "Word", base, base, base.upper(), *edited, other, other + " end", lines, "a a a a a a " * 12, text(30_000), "\x00 \x1c x y #$% <|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns named like those that the operators use inside."""
    rows = [(i, t, "x", 1, "y", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, n int, word string, slot int")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    tests = spark.createDataFrame([], "item_id bigint, text string")
    counted = suffixtree.count_words(none, F.lit(True))
    chances = suffixtree.word_chances(counted, suffixtree.grow_tree(counted))
    results = [
        pii.personal_data(none), pii.redact(none), decontaminate.overlaps(none, tests), neardup.near_duplicates(none),
        suffixtree.score_texts(none, chances, suffixtree.learn_contexts(none, chances)), rules.measure(none), bpe.encode(none, bpe.tokenizer_spec()),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_personal_data_found_and_masked():
    # Invented address, card, phone and account numbers that satisfy their checksums.
    text = "Mail a.b@ex-ample.org or call +49 (30) 1234567; host 10.0.0.255, card 4111-1111 1111 1111, IBAN DE89 3704 0044 0532 0130 00."
    assert [s.kind for s in pii.find_spans(text)] == ["email", "ip", "card", "phone", "iban"]
    assert all(part not in pii.mask(text) for part in ("a.b@", "1234567", "10.0", "4111", "3704"))
    assert pii.find_spans("10.0.0.256 and 4111 1111 1111 1112, a@b, +12 34, 078-05-1120") == []
    assert [s.kind for s in pii.find_spans("his SSN is 078-05-1120")] == ["national_id"]


def test_account_numbers_among_capitals_and_digits():
    # Well-known example account numbers, not real ones; XX is no country.
    german, british, unlisted = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "XX57 1234 5678 9012 345"
    for text in ("IBAN {} BIC COBADEFFXXX", "{} 2024", "REF AB12 {} EUR 100", "{}", "to {}, thanks", "{} Bank"):
        for number in (german, british, unlisted):
            assert pii.mask(text.format(number)) == text.format("<iban>"), (text, number)
    assert pii.mask(f"{german} {british}") == "<iban> <iban>"
    assert pii.ibans(german[:-1] + "1 BIC COBADEFFXXX") == pii.ibans(german + "x") == []


def test_addresses_match_plain_pattern():
    random, plain = Random(1), re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(random.choices("ab.@- ", k=random.randint(0, 25)))
        assert pii.emails(text) == [m.span() for m in plain.finditer(text)]


@pytest.mark.parametrize("pass_bytes", [100, 10**6])
def test_benchmark_windows(spark, docs, texts, pass_bytes):
    """Also with a benchmark that needs several passes."""
    items = {7: " ".join(words(texts[5])[10:40]), 8: "another LINE", 9: None, 10: " ".join(words(texts[11])[:13]), 11: ""}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = by_id(decontaminate.overlaps(docs, table, pass_bytes=pass_bytes))
    split = lambda t: [w.decode() for w in decontaminate.words_of((t or "").encode())]
    for i, text in texts.items():
        w, hit, named = split(text), set(), set()
        for item, t in items.items():
            v = split(t)
            size = min(13, len(v))
            for a in range(len(v) - size + 1 if size else 0):
                for b in range(len(w) - size + 1):
                    if w[b : b + size] == v[a : a + size]:
                        hit.update(range(b, b + size))
                        named.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(w), len(hit), sorted(named))


def test_near_duplicates(docs, texts, monkeypatch):
    """Also with groups and visitors split into small parts."""
    monkeypatch.setattr(neardup, "MEMBERS", 2)
    monkeypatch.setattr(neardup, "VISITORS", 2)
    sets = {}
    for i, text in texts.items():
        w = words(text)
        size = min(5, len(w))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if sets[a] and sets[b]):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = min(least[a], least[b])
    found = by_id(neardup.near_duplicates(docs.union(docs.filter("doc_id = 5"))))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), least[i]) for i in sets}


def test_long_pieces_hash_alike(monkeypatch):
    text = " ".join(map(str, range(5000))).encode()
    whole = neardup.Shingler().shingles(text)
    monkeypatch.setattr(neardup, "PIECE", 4096)
    assert (neardup.Shingler().shingles(text) == whole).all()


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (100, 90)], "a int, b int")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90}


def test_token_ids_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    spec = bpe.tokenizer_spec()
    library = Tokenizer.from_str(spec)
    for i, r in by_id(bpe.encode(docs, spec)).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(t.to_bytes(4, "little") for t in ids) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_alike():
    """Also one word of a million letters, in seconds."""
    random, model = Random(6), bpe.WordBpe(bpe.tokenizer_spec())
    for size in [*range(2, 40), 300, 500]:
        for letters in ("abe", "etaoinshrdlu", "é中x"):
            word = "".join(random.choices(letters, k=size)).encode()[:499] + b" "
            assert model.merge_long(word) == model.merge(word)
    start = monotonic()
    word = "".join(random.choices("etaoinshrdlu", k=10**6))
    ids, _ = model.encode_chunks([word.encode()])[word.encode()]
    assert ids == b"".join(t.to_bytes(4, "little") for t in model.library.encode(word, add_special_tokens=False).ids)
    assert monotonic() - start < 60


def test_suffix_tree_scores(docs, texts):
    learned = F.col("doc_id") % 3 != 0
    counts = suffixtree.count_words(docs, learned)
    tree = suffixtree.grow_tree(counts.filter("n > 0"))
    chances = suffixtree.word_chances(counts, tree)
    contexts = suffixtree.learn_contexts(docs.filter(learned), chances)
    found = by_id(suffixtree.score_texts(docs, chances, contexts))
    ends = {i: [*words(t), ""] for i, t in texts.items()}
    c = Counter(w for i, ws in ends.items() if i % 3 for w in ws)
    total = sum(c.values())
    for i, ws in ends.items():
        base = sum(math.log10((c[w] + 0.1) / (total + 0.1 * (len(c) + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(c[w] > 0 for w in ws))
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    # After any word, pairs and what they leave for other words sum to 1.
    size, own = len(contexts.words), 10**contexts.own
    assert len(contexts.pairs)
    for place in range(size):
        two_words = np.stack([np.full(size, place), np.arange(size)], 1)
        after = contexts.gains(two_words.ravel(), np.full(size, 2))[1::2]
        unknown = (1 - own.sum()) * 10 ** contexts.rest[place]
        assert (own * 10**after).sum() + unknown == pytest.approx(1)
    # After any ending, the chances of all letters sum to 1.
    model = suffixtree.SuffixTree([tuple(r) for r in tree.collect()])
    for ending in (b"", b" ", b" th", b"zz"):
        assert sum(model.chance(ending, letter) for letter in range(256)) == pytest.approx(256 / 251, abs=0.02)


def test_text_statistics(docs, texts):
    for i, r in by_id(rules.measure(docs)).items():
        text = texts[i] or ""
        w = WORD.findall(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_binomial_tail(spark):
    k, n, p = 7, 900, 0.01
    exact = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    row = spark.range(1).select(F.exp(rules.at_most(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).alias("p")).first()
    assert row.p == pytest.approx(exact)


def test_slots_balance_and_move_little(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    rows = shards.with_slots(docs, slots=256)
    sizes = shards.slot_sizes(rows)
    first = shards.assign_slots(sizes, 8)
    placed = shards.place(rows, sizes, first).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() < 0.01 * loads.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (first, shards.assign_slots(sizes, 9, first)))
    assert set(after) == set(before) and sum(before[s] != after[s] for s in before) < 0.2 * len(before)


def test_page_blocks():
    page = "<body><script>if (a<b) '<p>'</script><nav><a href='x>y'>Menu</a></nav><!-- <p>no</p> --><p>One &amp;\n <b>t</b>wo<br>three<p>Four"
    assert [b.text for b in blocks(page)] == ["Menu", "One & two three", "Four"]


@pytest.mark.parametrize("before", [
    "<svg width='1' />", "<svg/>", "<svg>", "<select>", "<noscript>", "<template>", "<svg><path d='M0'/><style/></svg>", "<select-menu></select-menu>", "<template-card>",
    "<svg><g><svg>no</svg>no</g></svg>", "<template><script>'</template>'</script>no</template>", "<SELECT a='>'><option>no</SELECT>", "<script src='x'/>no</script >",
])
def test_left_out_elements_keep_the_rest(before):
    for after in ("", "<svg>no</svg><select><option>no</select><template>no</template><noscript>no</noscript>"):
        assert [b.text for b in blocks(f"<body>{before}<p>One<p>Two</p>{after}")] == ["One", "Two"]
    assert [b.text for b in blocks("<p>One</p><script>if (a) '<p>no</p>'")] == ["One"]


@pytest.mark.parametrize("part", ["<a ", "<a '>", "<a \"<'>", "<div>x", "</p>", "<svg>", "<!", "<i '\"", "<p>x"])
def test_broken_pages_take_time_by_their_length(part):
    """Made-up broken markup of 300,000 characters."""
    start = monotonic()
    blocks(part * (300_000 // len(part)))
    assert monotonic() - start < 20


def test_quoted_ends_of_tags():
    assert [b.text for b in blocks("<p title='a > b'>One<p title=\"<i>\">Two<p title='>Three</p>")] == ["One", "Two", "Three"]
    assert [b.text for b in blocks("<p>One</p><!-- > --><p>Two</p><!-- no <p>no</p>")] == ["One", "Two"]


def test_repeated_word_weighs_like_others():
    one, many = extract.padded([blocks("<p>barley</p><p>" + "barley " * 900 + "</p>")])[0][:, 0, extract.PATH : -4]
    assert np.allclose(one, many)


def test_all_words_of_a_block_count():
    start = "one two three four five six seven eight "
    found = blocks(f"<p>{start}accept all cookies</p><p>{start}barley oats harvest</p>")
    first, second = extract.padded([found])[0][:, 0, extract.PATH : -4]
    assert (first != second).any()


def test_article_extraction(spark):
    random, weights = Random(1234), extract.learn(pages=600)
    pages = [layout(random) for _ in range(200)]
    rows = [(i, p) for i, (p, _) in enumerate(pages)] + [(1000, None), (1001, ""), (1001, "")]
    found = extract.extract(spark.createDataFrame(rows, "page_id bigint, html string"), weights).collect()
    texts = {r.page_id: r.text for r in found}
    right = sum(texts[i] == "\n\n".join(b.text for b in blocks(p) if b.text in main) for i, (p, main) in enumerate(pages))
    assert len(found) == 203 and texts[1000] == texts[1001] == "" and right > 0.85 * len(pages)
