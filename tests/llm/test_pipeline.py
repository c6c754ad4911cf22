"""End-to-end tests for the five pipeline stages on the dataset, edge cases and empty input."""

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from landfall.llm.frames import materialize
from landfall.llm.queries import table
from tests.building import get_sorted_column_values, make_df
from tests.llm.building import generate_text, add_dirty_data

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    def make_document(doc_id, text, lang="north"):
        return doc_id, text, lang, None, len(text) if text else None

    rows = [
        make_document(n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["north", "east"] * 60)
    ]
    # A made-up insult marks the documents that are labelled toxic.
    rows += [
        make_document(200 + n, f"{generate_text(200 + n, 60)} grub grub")
        for n in range(60)
    ]
    passage = " ".join(rows[2][1].split()[10:40])
    rows += [
        make_document(300, None, None),
        make_document(301, "1 2 3"),
        make_document(302, rows[0][1]),
        make_document(303, f"{generate_text(303, 50_000)}\n{passage}"),
        make_document(304, passage),
    ]
    labels = [(row[0], 1, int(row[0] >= 200)) for row in rows[:180]] + [
        (None, None, None)
    ]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    results = [
        add_dirty_data(
            make_df(spark, rows, DOCUMENTS_SCHEMA), "rejected", "n_removed", "copies"
        )
    ]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    assert all(
        df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes for df in results[1:-1]
    )
    input_ids, filtered_ids, deduped_ids, trimmed_ids, mixed_ids, packed_ids = (
        set(get_sorted_column_values(df, "doc_id")) for df in results
    )
    assert (
        input_ids - filtered_ids,
        filtered_ids - deduped_ids,
        deduped_ids - trimmed_ids,
    ) == ({None, 300, 301}, {302}, {304})
    assert set(results[3].collect()) == {
        *rows[:180],
        make_document(303, generate_text(303, 50_000)),
    }
    assert mixed_ids < trimmed_ids and packed_ids == mixed_ids


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_null_text_empty_text_and_empty_input(spark, tmp_path, name):
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    edge_case_df = make_df(
        spark, [(1, None, None, None, None), (2, "", "", "", 0)], DOCUMENTS_SCHEMA
    )
    expected_ids = {"language_id": [], "simhash_near_dedup": [1]}.get(name, [1, 2])
    stage = dict(STAGES)[name]
    assert (
        get_sorted_column_values(
            stage(spark, add_dirty_data(edge_case_df, "score"), str(tmp_path)), "doc_id"
        )
        == expected_ids
    )
    assert stage(spark, edge_case_df.limit(0), str(tmp_path)).isEmpty()


def test_pipeline_keeps_most_clean_and_drops_most_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert table(spark, data_dir, "documents").columns == COLUMNS
    packed_ids = set(get_sorted_column_values(run(spark, data_dir), "doc_id"))
    labels_df = table(spark, data_dir, "labels")
    clean_ids, toxic_ids = (
        set(get_sorted_column_values(labels_df.filter(condition), "doc_id"))
        for condition in ("quality > toxic", "toxic = 1")
    )
    assert len(clean_ids & packed_ids) > 0.87 * len(clean_ids) and len(
        toxic_ids & packed_ids
    ) < 0.5 * len(toxic_ids)
