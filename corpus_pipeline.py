"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from galley.folders import NewFolder
from galley.llm.decontamination import decontaminate
from galley.llm.jobs import read_table
from galley.llm.language_id import filter_identified_languages, train_language_model
from galley.llm.line_dedup import find_boilerplate, remove_lines
from galley.llm.simhash import drop_near_duplicates
from galley.llm.unigram import UnigramTokenizer, read_pieces, tokenize
from galley.session import materialize, scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `lang` and drop unidentified texts, including nulls and texts with no letters.

    The filter uses only the text, so a row with a null or incorrect `lang` may be kept. Columns are unchanged.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each text and recompute `n_chars`.

    No rows are dropped. Text is unchanged when the source is null, and null text stays null.
    """
    cleaned_df = remove_lines(docs, find_boilerplate(docs), count_col=None)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding or replacing `token_ids`, `n_tokens` and `round_trip`. Null text yields null ids."""
    return tokenize(docs, UnigramTokenizer(read_pieces()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet in the shared folder.

    Each stage's output is deleted once the next stage's is written, so at most two copies exist at a time.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in cleaning_stages:
        output_folder = NewFolder(spark, scratch_folder(spark))
        docs = materialize(stage(spark, docs, sf_dir), output_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = output_folder
    return last_stage(spark, docs, sf_dir)
