"""Queries that run each operator over a full corpus, given a Spark session and a data directory.

Large outputs are replaced with digests. Models are trained only on rows that are not held out.
Where a query can be expressed in SQL, the equivalent DuckDB statement follows the function.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from cartlake.llm import spans
from cartlake.llm.decontamination import detect_contamination
from cartlake.llm.grid_order import link_embeddings
from cartlake.llm.jaccard_join import jaccard_join
from cartlake.llm.language import fit_languages, identify_languages
from cartlake.llm.packing import WINDOW, pack_documents
from cartlake.llm.prefix_counts import token_count, with_prefix_counts
from cartlake.llm.quality import fit_quality, score_quality
from cartlake.llm.repeats import find_repeats
from cartlake.llm.tables import (
    held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from cartlake.llm.token_files import read_token_files, write_token_files
from cartlake.llm.tokenizer import vocabulary_path
from cartlake.llm.toxicity import fit_toxicity, score_toxicity
from cartlake.session import new_scratch_path

PACKED_END_ID = 1
STORED_END_ID = 2

_WORDS_SQL = rf"""regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark text and a digest of the matching items."""
    contamination_df = detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = f"""WITH
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        array_to_string(words[place : place + 12], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
phrases AS (
    SELECT doc_id, place, size, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM texts, (SELECT DISTINCT size FROM windows) sizes)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
        FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents using the corpus's source mixture and return each piece's window position."""
    return piece_digests(
        pack_documents(
            read_documents(spark, data_dir), vocabulary_path(), PACKED_END_ID
        )
    )


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    placement_columns = ["doc_tokens", "sequence_id", "offset", "source"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_columns, *extra_columns
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(documents, read_training_labels(spark, data_dir))
    return _with_held_out(score_quality(documents, model))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 400-byte substrings.

    ``n_passage_bytes`` also counts repeated passages of over 50 words that are below that length.
    """
    return find_repeats(read_documents(spark, data_dir), with_passages=True).select(
        "doc_id",
        "n_bytes",
        spans.total_length(col("repeats")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        spans.total_length(col("passages")).alias("n_passage_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return _with_held_out(score_toxicity(documents, model))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text alone."""
    documents = read_documents(spark, data_dir)
    model = fit_languages(documents.where(~held_out()))
    return _with_held_out(identify_languages(documents, model))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component within its label, and its link count."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


EMBEDDING_COMPONENTS_SQL = """WITH RECURSIVE
usable AS (
    SELECT vec_id, label, list_filter(embedding::DOUBLE[], lambda x: isfinite(x)) AS vector
    FROM embeddings
    WHERE len(vector) = len(embedding) AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT ours.vec_id, theirs.vec_id AS other
    FROM usable ours JOIN usable theirs USING (label)
    WHERE ours.vec_id <> theirs.vec_id AND CASE WHEN len(ours.vector) = len(theirs.vector)
        THEN list_cosine_similarity(ours.vector, theirs.vector) >= 0.93 END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    return with_prefix_counts(
        read_documents(spark, data_dir), vocabulary_path()
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > WINDOW).alias("over_limit"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return a checksum of each document's token IDs."""
    output_dir = new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir), output_dir, vocabulary_path(), STORED_END_ID
    )
    documents = read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _with_held_out(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", held_out().alias("held_out"), *scores.drop("doc_id").columns
    )
