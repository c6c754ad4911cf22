"""Test passthrough of extra columns whose names are duplicated (as after a join) or need quoting."""

import pytest
from pyspark.sql import functions as F

from landfall.llm.frames import one_per_id
from landfall.llm.language import identify_languages, fit_language_model
from landfall.llm.mixing import apply_mixture
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.substrings import remove_repeats
from tests.llm.building import create_corpus_df, generate_text

EXTRA_COLUMNS = ["twin", "twin", "Twin", "a.b", "x `y`"]

OPERATORS = {
    "one_per_id": lambda df: one_per_id(df, "doc_id"),
    "drop_near_duplicates": drop_near_duplicates,
    "remove_repeats": lambda df: remove_repeats(df).drop("n_words", "n_removed"),
    "apply_mixture": lambda df: apply_mixture(
        df, df.select("doc_id", F.lit(1).alias("copies")).distinct()
    ),
}


@pytest.fixture
def docs(spark):
    extra_columns = (
        F.lit(index).alias(name) for index, name in enumerate(EXTRA_COLUMNS)
    )
    return create_corpus_df(spark, [generate_text(1, 30), None]).select(
        "*", *extra_columns
    )


@pytest.mark.parametrize("repeated", [False, True])
@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_extra_column_names_order_and_values(docs, operator, repeated):
    result_df = OPERATORS[operator](docs.union(docs) if repeated else docs)
    assert result_df.columns == docs.columns
    assert sorted(result_df.collect()) == docs.collect()


def test_appends_language_columns_after_extra_columns(docs):
    result_df = identify_languages(
        docs, fit_language_model(docs.withColumn("lang", F.lit("north")))
    )
    assert result_df.columns == [*docs.columns, "lang_pred", "score", "rejected"]
    assert sorted(row[:-3] for row in result_df.collect()) == docs.collect()
