"""Each operator against a plain version of its rule, on small tables with odd rows."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelflow.llm.backoff_scores import PENALTY, backoff_scores
from panelflow.llm.components import connected_components
from panelflow.llm.decontamination import find_leaks, without_leaks
from panelflow.llm.quality_outliers import text_statistics
from panelflow.llm.repeated_passages import remove_repeats, without_repeats
from panelflow.llm.similarity_join import _neighbours, part_hashes, similar_groups
from panelflow.llm.token_counts import count_tokens
from panelflow.llm.toxicity import maximal_segments


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def components(count: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(count))
    for _ in range(count):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_match_all_pairs(odd_docs, words, percent):
    rows = odd_docs.where("doc_id is not null").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    sets = []
    for row in rows:
        w = words_of(row.text)
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()})
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
        if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    roots = components(len(rows), links)
    found = {r.doc_id: r for r in similar_groups(odd_docs, words, percent).collect() if r.doc_id is not None}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        row.doc_id: (len(s), rows[root].doc_id) for row, s, root in zip(rows, sets, roots)
    }


def test_similar_groups_keep_every_row(odd_docs, no_docs):
    assert similar_groups(odd_docs).count() == odd_docs.count()
    assert similar_groups(no_docs).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_pairs_at_the_threshold_agree_in_a_part(percent):
    random = np.random.default_rng(1)
    for small in [*range(4, 60), 200, 1000]:
        large = int(random.integers(small, small * 100 // percent + 1))
        shared = -(-percent * (small + large) // (100 + percent))
        if shared > small or shared == large:
            continue
        values = random.integers(0, 1 << 63, small + large - shared, dtype=np.uint64) * np.uint64(2)
        one, other = np.sort(values[:small]), np.sort(np.append(values[:shared], values[small:]))
        assert np.isin(*(part_hashes(own, percent)[0] for own in (one, other))).any()
        for common in (values[::3], values[small // 4 :], values):
            assert np.isin(*(part_hashes(own, percent, np.sort(common))[0] for own in (one, other))).any()


def test_a_common_line_makes_no_neighbours(spark):
    random = np.random.default_rng(2)
    line = "this line made up for the test stands in every text and connects none of them"
    texts = [f"{line}\n" + " ".join(map(str, random.integers(0, 1 << 40, 90))) for _ in range(1500)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _neighbours(docs, 5, 80).count() < 20
    assert similar_groups(docs).where("doc_id <> component_id").collect() == [(1500, 103, 0)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(300).select((F.xxhash64("id")).alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    star = spark.range(50).select(F.lit(7).cast("long").alias("a"), (F.col("id") + 1000).alias("b"))
    roots = connected_components(chain.union(star))
    assert sorted(r["count"] for r in roots.groupBy("root").count().collect()) == [51, 301]


def plain_cut(rows: list) -> dict:
    seen, left = {}, {}
    for row in rows:
        data = (row.text or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (row.doc_id, i)) != (row.doc_id, i):
                covered[i : i + 100] = True
        left[row.doc_id] = (len(data), bytes(np.frombuffer(data, np.uint8)[~covered]))
    return left


def test_repeated_passages_match_a_plain_scan(odd_docs, no_docs):
    rows = odd_docs.where("doc_id is not null").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    found = remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found if r.doc_id is not None} == plain_cut(rows)
    for r in found:
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)
    kept = without_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0


def test_texts_around_a_common_line_are_spread(spark, monkeypatch):
    random = np.random.default_rng(3)
    words = lambda: "".join(map(chr, random.integers(97, 123, 70)))
    line, after = "This line of eighty bytes stands in every document, with other text around it.\n\n", [words() for _ in range(1500)]
    rows = [(i, words() + line + after[i % 1500]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    shares, apply = [], GroupedData.applyInArrow

    def measured(grouped, *args):
        sizes = [r[1] for r in grouped._df.groupBy("bucket").agg(F.sum(F.length("records"))).collect()]
        shares.append(max(sizes) / sum(sizes))
        return apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    found = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == plain_cut(docs.orderBy("doc_id").collect())
    assert max(shares) < 0.5


def test_token_counts_equal_the_tokenizer(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " ", "I'll say  it's\n\n1² or ½", "<|endoftext|>x<|endoftext|>", "日本語 テスト", "\x1c a\x85b", "word " * 600, "ՠa", "ñandú_3 über"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_tokens(docs, path).collect():
        text = texts[row.doc_id] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len(text.encode()), expected > 512)
    assert count_tokens(no_docs, path).count() == 0


def test_backoff_scores_match_plain_counts(odd_docs, no_docs):
    docs = odd_docs.select("text").withColumn("doc_id", F.monotonically_increasing_id()).cache()
    rows = docs.collect()
    grams, total = [], collections.Counter()
    for row in rows:
        w = words_of(row.text)
        own = collections.Counter(g for n in (1, 2, 3) for g in zip(*[w[k:] for k in range(n)]))
        grams.append((w, own))
        total.update(own)
    size = sum(len(w) for w, _ in grams)
    found = {r.doc_id: r for r in backoff_scores(docs).collect()}
    for row, (w, own) in zip(rows, grams):
        expected = 0.0
        for k in range(len(w)):
            for n in (3, 2, 1):
                run = tuple(w[max(0, k - n + 1) : k + 1])
                seen = total[run] - own[run]
                if len(run) == n and (seen or n == 1):
                    history = total[run[:-1]] - own[run[:-1]] if n > 1 else size - len(w)
                    expected += math.log(max(seen, 1) / history) + (3 - n) * math.log(PENALTY)
                    break
        assert found[row.doc_id].n_words == len(w)
        assert found[row.doc_id].log_score == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert backoff_scores(no_docs).count() == 0


def test_leaks_with_edits_are_found_and_clean_texts_stay(spark, odd_docs, no_docs):
    long = [f"w{i}" for i in range(40)]
    changed = [*long[:10], "other", *long[11:20], *long[22:30], "extra", *long[30:]]
    filler = [f"x{i}" for i in range(50)]
    docs = spark.createDataFrame(
        [(1, " ".join(filler + long + filler)), (2, " ".join(filler + changed).upper()), (3, " ".join(filler)),
         (4, " ".join(long[:20] + filler)), (5, None), (6, "")], "doc_id long, text string",
    )
    items = spark.createDataFrame([(10, ", ".join(long)), (11, None), (12, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert {k: r.edits for k, r in found.items()} == {(1, 10): 0, (2, 10): 4}
    text = " ".join(filler + long + filler)
    assert text[found[1, 10].start : found[1, 10].end] == " ".join(long)
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6]
    assert find_leaks(no_docs, items).count() == 0
    assert without_leaks(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_text_statistics_match_plain_counts(odd_docs):
    for row in text_statistics(odd_docs.withColumn("doc_id", F.monotonically_increasing_id()).withColumn("copy", F.col("text"))).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row.copy or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i : i + 3])] > 1}
        lines = [line for line in (row.copy or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.copy or ""))


def test_maximal_segments():
    assert maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert maximal_segments(np.array([-1.0])) == []
