"""Tests for the predefined corpus queries and the pipeline, on the sample corpus and an empty corpus."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.support import assert_same_rows, final_plan, sorted_rows
from tests.test_executor_loss import simulate_executor_loss
from tillroll.llm import queries
from tillroll.llm.decontamination import normalize
from tillroll.session import run_concurrently
from tillroll.sources.workspace import materialize

QUERIES = (
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.shuffled_shards,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.page_languages,
    queries.source_mix,
    queries.rule_verdicts,
    queries.quality_scores,
)


def table(sf_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def expected_word_targets(docs: list[dict]) -> dict:
    word_counts = count_words_by_source(docs)
    targets = brute_force.targets(
        word_counts,
        dict(zip(sorted(word_counts), cycle((3, 1, 2)))),
        Fraction(3, 2),
        Fraction(2),
    )
    return {source: int(target + Fraction(1, 2)) for source, target in targets.items()}


def count_words_by_source(docs: list[dict]) -> Counter:
    return Counter(
        doc["source"] for doc in docs for _ in brute_force.split_words(doc["text"])
    )


def find_contaminated_doc_ids(docs: list[dict], sf_dir: str) -> set[int]:
    benchmark_texts = [normalize(item["text"]) for item in table(sf_dir, "benchmark")]
    return {
        doc["doc_id"]
        for doc in docs
        if any(map(normalize(doc["text"]).__contains__, benchmark_texts))
    }


@pytest.fixture(scope="module")
def docs(sample_folder) -> list[dict]:
    return table(sample_folder, "documents")


@pytest.fixture(scope="module")
def results(spark, sample_folder) -> dict:
    def run_query(query) -> list:
        result_df = query(spark, sample_folder)
        rows = result_df.collect()
        assert not any(
            operator in final_plan(result_df)
            for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )
        return rows

    return dict(zip(QUERIES, run_concurrently(spark, run_query, QUERIES)))


@pytest.fixture(scope="module")
def stages(spark, sample_folder) -> list[list[dict]]:
    outputs = [queries.read_table(spark, sample_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_folder), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    return [output.toArrow().to_pylist() for output in outputs[1:]]


def test_near_duplicates_match_brute_force(results, docs):
    expected = brute_force.duplicate_clusters(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    assert_same_rows(results[queries.near_duplicate_classes], expected)


def test_flags_documents_containing_benchmark_items_as_contaminated(
    results, docs, sample_folder
):
    contaminated_ids = {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    }
    assert contaminated_ids and contaminated_ids == find_contaminated_doc_ids(
        docs, sample_folder
    )


def test_shards_are_balanced_and_manifest_matches_documents(results, docs):
    rows = results[queries.shuffled_shards]
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, 16) for position in range(len(docs))
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts.items()],
    )


def test_repeated_passages_match_brute_force(results, docs):
    sizes = [len(doc["text"].encode()) for doc in docs]
    deduplicated = brute_force.without_repeats([doc["text"] for doc in docs], 400)
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, size, (spans, remaining) in zip(docs, sizes, deduplicated)
    ]
    assert_same_rows(results[queries.repeated_passages], expected)


def test_source_mix_meets_word_targets(results, docs):
    word_counts = Counter()
    for row in results[queries.source_mix]:
        assert 0 <= row.taken <= 2 * row.size
        word_counts[row.source] += row.taken
    assert word_counts == expected_word_targets(docs)


def test_text_language_matches_declared_and_fusion_does_not_reduce_accuracy(results):
    rows = results[queries.page_languages]
    fused_matches, text_matches = (
        sum(row[column] == row.declared for row in rows)
        for column in ("language", "text_language")
    )
    assert fused_matches >= text_matches > 0.98 * len(rows)


def test_toxicity_accuracy_on_holdout_set(spark, large_folder):
    labels_df = queries.read_table(spark, large_folder, "labels")
    rows = (
        queries.toxicity_scores(spark, large_folder)
        .join(labels_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert brute_force.roc_auc([(row.score, row.toxic) for row in rows]) > 0.95
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )
    false_positives = [bool(row.passages) for row in rows if not row.toxic]
    assert sum(false_positives) / len(false_positives) == pytest.approx(0.05, abs=0.02)


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.quality_scores])
def test_quality_accuracy_on_holdout_set(spark, large_folder, tmp_path, query):
    labels_df = queries.read_table(spark, large_folder, "labels")
    labels_df.where(~queries.held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_folder}/documents.parquet")
    rows = (
        query(spark, str(tmp_path))
        .join(labels_df.where(queries.held_out()), "doc_id")
        .collect()
    )
    is_correct = [
        row.kept == row.quality for row in rows if not row.asDict().get("base_failed")
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_each_stage_correctly_transforms_previous_stage_output(stages, sample_folder):
    filtered, deduplicated, decontaminated, mixed, sharded = stages
    filtered_ids, deduplicated_ids, decontaminated_ids = (
        {doc["doc_id"] for doc in stage} for stage in stages[:3]
    )
    matches_label = [
        (label["doc_id"] in filtered_ids) == label["quality"]
        for label in table(sample_folder, "labels")
    ]
    assert sum(matches_label) > 0.99 * len(matches_label)
    assert deduplicated_ids == {
        row[1]
        for row in brute_force.duplicate_clusters(
            [(doc["doc_id"], doc["text"]) for doc in filtered]
        )
    }
    assert decontaminated_ids == deduplicated_ids - find_contaminated_doc_ids(
        deduplicated, sample_folder
    )
    assert count_words_by_source(mixed) == expected_word_targets(
        decontaminated
    ) and all(doc["n_chars"] == len(doc["text"]) for doc in mixed)
    assert_same_rows(
        [list(doc.values())[:5] for doc in sharded], [doc.values() for doc in mixed]
    )
    assert sorted((doc["slot"], doc["shard"]) for doc in sharded) == [
        divmod(n, 16) for n in range(len(mixed))
    ]


def test_pipeline_is_deterministic_under_executor_loss(spark, stages, sample_folder):
    with ThreadPoolExecutor(1) as pool:
        future, interval_seconds = (
            pool.submit(lambda: sorted_rows(corpus_pipeline.run(spark, sample_folder))),
            0.3,
        )
        while wait([future], interval_seconds).not_done:
            simulate_executor_loss(spark)
            interval_seconds *= 1.1
    assert future.result() == sorted_rows([doc.values() for doc in stages[-1]])


def test_empty_corpus_returns_empty_results(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{sample_folder}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    jobs = (corpus_pipeline.run, *QUERIES)
    assert run_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).collect(), jobs
    ) == [[]] * len(jobs)
