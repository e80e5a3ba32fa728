import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import sorted_rows
from tillroll.llm import bwt
from tillroll.llm.repeats import RepeatConfig, remove_repeats

SHARD_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abcabcabcabc"]), min_size=1
).map(b"".join)


def rotations(text: bytes, depth: int) -> list[bytes]:
    return [(text * (depth + 1))[start : start + depth] for start in range(len(text))]


def assert_equals_brute_force(result_df, rows, min_length: int) -> None:
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_df.collect()
    ]
    expected = brute_force.without_repeats([row[1] for row in rows], min_length)
    assert sorted_rows(actual) == sorted_rows(
        [(row[0], *removal) for row, removal in zip(rows, expected)]
    )


@settings(deadline=None, database=None)
@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=4), st.integers(1, 70))
def test_bwt_merge_sorts_rotations_and_bounds_common_prefix_lengths(shards, depth):
    transforms, all_rotations = [], []
    for text in shards:
        last_bytes, rows = bwt.transform(
            np.frombuffer(text, np.uint8), np.arange(len(text))
        )
        transforms.append(last_bytes)
        all_rotations += [
            rotation for _, rotation in sorted(zip(rows, rotations(text, depth)))
        ]
    merged = bwt.merge(transforms, depth)
    ordered = [all_rotations[row] for row in merged.order]
    assert ordered == sorted(all_rotations)
    for pair, reported_lcp in zip(zip(ordered, ordered[1:]), merged.common[1:]):
        lcp = len(commonprefix(pair))
        assert (
            reported_lcp == depth
            if lcp == depth
            else reported_lcp <= lcp < max(2 * reported_lcp, 8)
        )


@pytest.mark.parametrize("size", [1, 13])
def test_remove_repeats_matches_brute_force_on_repetitive_text(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(150))) + chr(70 + doc_id))
        for doc_id in range(40)
    ]
    assert_equals_brute_force(
        remove_repeats(
            make_documents_df(spark, rows), RepeatConfig(size, shard_bytes=2000)
        ),
        rows,
        size,
    )


def test_finds_all_repeats_when_frequent_passage_overflows_bucket(spark):
    short, long = prose(0)[:35], prose(1)[:70]
    rows = [
        (n, prose(n, 12) + (long if n % 2 else short) + prose(n // 2 + 500, 12))
        for n in range(10, 100)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows),
        RepeatConfig(40, shard_bytes=100, shards_per_bucket=3),
    )
    assert_equals_brute_force(result_df, rows, 40)


def test_repeats_require_400_bytes_and_cannot_span_document_boundaries(spark):
    first, second, third = (
        prose(seed, 200).encode("ascii", "replace").decode()[:400] for seed in range(3)
    )
    texts = [
        f"1{first}2",
        f"3{first}",
        f"4{second[1:]}5",
        f"6{second[1:]}7",
        third,
        f"8{third[:200]}",
        third[200:],
    ]
    result_df = remove_repeats(make_documents_df(spark, enumerate(texts)).coalesce(1))
    assert sorted_rows(result_df.select("doc_id", "kept_text")) == list(
        enumerate(["12", "3", *texts[2:]])
    )


def test_detects_self_overlapping_repeats(spark):
    rng, rows = random.Random(0), []
    for period in (1, 7, 150, 399, 400):
        for length in (399 + period, 400 + period, 900):
            pattern = "".join(rng.choices("abcdef", k=period - 1)) + chr(
                ord("A") + len(rows)
            )
            rows.append((len(rows), (pattern * length)[:length]))
    assert_equals_brute_force(remove_repeats(make_documents_df(spark, rows)), rows, 400)


def test_edge_case_rows_match_brute_force(spark):
    docs_df = make_edge_case_documents_df(spark)
    result_df = remove_repeats(docs_df, RepeatConfig(60))
    assert_equals_brute_force(result_df, EDGE_CASE_ROWS, 60)
    assert_columns_pass_through(result_df, docs_df, "spans", "kept_bytes", "kept_text")
