"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four return rows of `documents`
unchanged and pass through any extra columns, regardless of name; source mixing emits one row per
copy, with the same id. The first stage drops documents whose text is null or contains no letters.
Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratinglab.llm.columns import passthrough_struct
from ratinglab.llm.jobs import PACKING_TOKENIZER, is_held_out
from ratinglab.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
    is_identified,
)
from ratinglab.llm.mixing import explode_copies, plan_mix
from ratinglab.llm.near_duplicates import drop_near_duplicates
from ratinglab.llm.packing import build_training_sequences
from ratinglab.llm.quality import apply_policy, build_rule_ledger
from ratinglab.llm.tables import read_corpus, resolve_tokenizer_path
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labeled languages.

    This includes text in other scripts and random letters. Duplicate rows are kept or dropped
    together. If there are no training labels, only documents without letters are dropped.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(has_letter())
    predictions = identify_languages(
        docs.select(passthrough_struct(docs), "text"), model
    )
    return predictions.where(is_identified()).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones."""
    rule_results = build_rule_ledger(docs.select(passthrough_struct(docs), "text"))
    return apply_policy(rule_results).where("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group.

    Duplicate rows are reduced to one. Text that is null or has no words never counts as a duplicate.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source has its target share of the word count.

    Null is treated as a separate source. A source with no words contributes no rows.
    """
    plan = plan_mix(docs.select(passthrough_struct(docs), "doc_id", "source", "text"))
    return explode_copies(plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document copies into token `ids` sequences with segment `doc_ids` and `lengths`.

    Null text becomes a single end token. Columns other than `doc_id` and `text` are ignored.
    """
    return build_training_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage is written as Parquet under `out_dir`, or in the shared directory, and read back by
    the next stage. Its scratch tables are deleted before the next stage starts. Rerunning with an
    existing output directory skips completed stages.
    """
    outputs = Outputs.of_job(spark, "corpus_pipeline", out_dir, sf_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = outputs.once(name, partial(stage, spark, docs, sf_dir))
    return docs
