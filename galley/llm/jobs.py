"""Jobs that run each corpus operator on a data directory with the project's default settings.

The directory must contain the tables that the job reads, stored as `<name>.parquet`: `documents` (doc_id, text, lang,
source, n_chars), `labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding, label), `pages` (page_id, url)
or `benchmark` (item_id, text).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from galley.llm.decontamination import find_contamination
from galley.llm.embedding_dedup import find_embedding_groups
from galley.llm.host_reputation import classify_urls
from galley.llm.language_id import train_language_model
from galley.llm.line_dedup import find_boilerplate, remove_lines
from galley.llm.quality import train_quality_model
from galley.llm.secret_scan import (
    BASE_RULES,
    labelled_samples,
    secret_spans,
    train_randomness_model,
)
from galley.llm.sharding import HashRing, assign_shards
from galley.llm.simhash import find_simhash_groups
from galley.llm.unigram import UnigramTokenizer, read_pieces, tokenize
from galley.llm.urls import ALLOW, BLOCK, UrlRule, url_path
from galley.operators.columns import evaluate_once
from galley.operators.skew import join_lookup
from galley.session import materialize

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this module, keyed by name."""
    return {
        name.removeprefix("run_"): job
        for name, job in globals().items()
        if name.startswith("run_")
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least `threshold`, marking each group's first as kept."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"), threshold)


def run_quality_classifier(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score the quality of every document, holding a quarter out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to host reputation.

    A page is joined to its document by the id at the end of its URL path, and is bad if that document is labelled
    toxic or low quality.
    """
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(\.html?)?/?\z", 1).try_cast(
        "bigint"
    )
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.max(greatest(col("quality") == 0, col("toxic") == 1)).alias("is_bad")
    outcomes = materialize(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    )
    return classify_urls(join_lookup(pages, outcomes, ["doc_id"], "left"), URL_RULES)


def run_sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, co-locating identical texts where they fit.

    `law` identifies this balance guarantee. A row's shard depends on the other rows as well as its key, so
    `grown_shard`, the key-only assignment after adding a shard, is null. Null text is treated as empty for `size`
    and `text_crc32`.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(digests, HashRing(shards), key_col="text_hash").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from the text of its documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_lines(docs, find_boilerplate(docs))


def run_sentencepiece(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as piece ids and check that they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, UnigramTokenizer(read_pieces(model_path))).drop("text")


def run_simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within a Hamming distance of three."""
    groups = find_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    return join_lookup(
        docs.select("doc_id"), materialize(matches_by_doc), ["doc_id"], "left"
    ).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "fewest_edits",
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_randomness_model(labelled_samples(docs))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return evaluate_once(docs, "found", secret_spans("text", model)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a fifth out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    prediction = train_language_model(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        col("verdict.language").alias("lang_pred"),
        "verdict.score",
        "verdict.bits_per_byte",
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to one of `num_folds` folds, reproducibly across runs and tools."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
