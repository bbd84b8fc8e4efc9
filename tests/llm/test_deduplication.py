"""Exact copies, near copies and repeated passages, each against a brute-force version."""

import hashlib
import itertools
import random

import duckdb
import pytest

from tidewater.llm import exact_dedup, repeats, simhash

DOCS = "doc_id long, text string, lang string, salt int, print long, component_id long"


def rows_with(texts, first=0):
    """Made-up documents; the last columns clash with names that the operators use."""
    return [(first + i, text, "en", i, i, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, small edits, shared passages and odd rows, made up for these tests."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeéñ", k=rnd.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    base, passage = [prose(rnd.randint(30, 200)) for _ in range(40)], prose(30)
    edited = [f"{text[:-4]} {prose(1)}" for text in base[:15] for _ in range(3)]
    shared = [f"{prose(10)} {passage} {prose(10)}" for _ in range(15)]
    return base + edited + shared + base[:5] + [base[0].upper(), None, "", " ", "a", "É", "é", passage * 30, "x" * 49, "x" * 50]


def test_exact_groups_match_sql(spark, texts):
    docs = spark.createDataFrame(rows_with(texts), DOCS)
    con = duckdb.connect()
    documents = docs.select("doc_id", "text").toArrow()
    want = sorted(con.execute(exact_dedup.EXACT_GROUPS_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect())) == want
    assert documents.num_rows == len(want)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in want if r[3]]


def test_exact_copies_without_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_exact_copies(docs).collect()) == [(0, "b"), (1, "a")]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, texts):
    docs = spark.createDataFrame(rows_with(texts), DOCS)
    prints = [simhash.simhash(text) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(set(prints))  # some groups hold different fingerprints
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_chains_of_near_fingerprints_are_one_group(spark):
    """A chain of fingerprints three bits apart, and a cluster around one, without any text."""
    rnd = random.Random(3)
    chain, at = [], rnd.getrandbits(63)
    for _ in range(40):
        chain.append(at)
        for bit in rnd.sample(range(63), 3):
            at ^= 1 << bit
    hub = rnd.getrandbits(63)
    cluster = [hub] + [hub ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(40), 2)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in chain + cluster], "print long"))
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    assert {roots[p] for p in chain} == {min(chain)} and {roots[p] for p in cluster} == {min(cluster)}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def without_repeats(rows, length):
    seen, out = {}, {}
    for number, text in sorted(rows):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at:at + length], number)
    for number, text in rows:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] < number:
                gone[at:at + length] = [True] * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[number] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 23, 2000])
def test_repeated_passages_match_brute_force(spark, texts, block_bytes):
    rows = rows_with(texts + ["ab" * 400, "ab" * 300, "q" * 500])
    docs = spark.createDataFrame(rows, DOCS)
    binary = repeats.remove_repeats(docs.withColumn("text", docs["text"].cast("binary")), 50, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in binary.collect()}
    assert got == without_repeats([(r[0], (r[1] or "").encode()) for r in rows], 50)


def test_repeats_across_slices_of_a_long_text(spark):
    rnd = random.Random(8)
    long = "".join(rnd.choices("abcdefgh ", k=repeats.SLICE + 5000))
    cut = long[:100] + "!" + long[repeats.SLICE - 3000:]
    docs = spark.createDataFrame([(1, long), (2, cut), (3, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in repeats.remove_repeats(docs, block_bytes=200_000).collect()}
    assert got == {1: (0, long), 2: (len(cut) - 1, "!"), 3: (0, "")}
    assert hashlib.sha256(got[1][1].encode()).digest() == hashlib.sha256(long.encode()).digest()
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_task_sends_equal_texts_once(spark):
    texts = spark.range(0, 3000, 1, 3).selectExpr("id doc_id", "concat('copy ', id % 2) content", "sha2(content, 256) text_sha256")
    sent = exact_dedup.combine_by_task(texts, salts=100).collect()
    assert len(sent) == 3 * 2 and sum(row.copies for row in sent) == 3000
