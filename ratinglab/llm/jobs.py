"""Jobs that apply one corpus operator to a whole stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import quality
from ratinglab.llm.columns import WORD_PATTERN, sanitize_text, word_count
from ratinglab.llm.html_extraction import extract_main_text
from ratinglab.llm.language_id import (
    fit_language_model,
    identify_languages,
    is_identified,
)
from ratinglab.llm.licenses import scan_licenses
from ratinglab.llm.mixing import plan_mix
from ratinglab.llm.near_duplicates import near_duplicate_components
from ratinglab.llm.neighbours import nearest_neighbours
from ratinglab.llm.packing import pack_pieces, tokenize_into_pieces
from ratinglab.llm.prefix_trie import PrefixTrie, build_prefix_trie
from ratinglab.llm.substrings import remove_duplicate_substrings
from ratinglab.llm.tables import read_corpus, resolve_tokenizer_path
from ratinglab.llm.token_counts import Vocabulary, count_tokens
from ratinglab.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from ratinglab.llm.whitening import fit_whitening, whiten
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import scratch_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
QUERY_ID_MODULUS = 20
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute quality metrics for each document and apply the base and current quality policies.

    Writes the `ledger` table, which can be reused to apply later policies, and the rule `ablations`.
    """
    outputs = Outputs.of_job(spark, "quality_verdicts", out_dir)
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ledger_df = outputs.write("ledger", quality.build_rule_ledger(docs_df).drop("text"))
    outputs.write("ablations", quality.compute_rule_ablations(ledger_df))
    return quality.apply_policy(ledger_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document, with source weights cycling through 5, 2, 1."""
    docs_df = read_corpus(spark, data_dir, "documents")
    sizes_df = scratch_table(
        docs_df.select("doc_id", "source", word_count(sanitize_text()).alias("size"))
    )
    plan_df = plan_mix(sizes_df, size=F.col("size"))
    n_sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "rate", "n_copies"
    )


def classify_page_urls(
    spark: SparkSession,
    data_dir: str,
    labelled_df: DataFrame,
    rules: Sequence[UrlRule] = SITE_RULES,
) -> DataFrame:
    """Allow or block each page using `rules`, falling back to a URL model fitted on `labelled_df`."""
    classified_df = classify_urls(
        read_corpus(spark, data_dir, "pages"), fit_url_model(labelled_df), rules
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def pack_corpus(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences using best-fit bin packing.

    Returns the placement of each piece, with a checksum instead of its token ids.
    """
    docs_df = read_corpus(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def find_license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "containment", "matches")


def count_document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy subword tokenization."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts_df = count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the first in each cluster to keep."""
    return near_duplicate_components(read_corpus(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.where(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings_df
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out from training."""
    docs_df = read_corpus(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~is_held_out()))
    )
    held_out_col = is_held_out().alias("held_out")
    identified_col = is_identified().alias("kept")
    return predictions_df.select(
        "doc_id", held_out_col, "lang_pred", "score", "familiarity", identified_col
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct conversation prefixes and the tokens saved by sharing each one."""
    return build_trie_report(
        build_prefix_trie(read_corpus(spark, data_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduped_df = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def whiten_corpus_embeddings(
    spark: SparkSession, data_dir: str, *, n_components: int | None = None
) -> DataFrame:
    """Whiten the embeddings so that their components are uncorrelated and have unit variance."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return whiten(embeddings_df, fit_whitening(embeddings_df, n_components)).select(
        "vec_id", "whitened"
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, keyed by its smallest conversation id and its depth.

    Each row has a digest of the conversations ending at that node. Tokens are UTF-8 bytes.
    """
    empty_digest = F.sha2(F.lit(""), 256)
    nodes_df = trie.with_parents().join(trie.end_digests(), "node_id", "left")
    return nodes_df.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", empty_digest).alias("ends_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic one-third holdout set for language ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
