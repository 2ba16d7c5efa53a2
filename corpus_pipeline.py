"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
See each stage's underlying operator for how it handles nulls, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm import jobs
from starsieve.llm.chunks import resolve_tokenizer_path
from starsieve.llm.decontamination import drop_contaminated
from starsieve.llm.packing import bucket_by_length, tokenize_and_split
from starsieve.llm.repeats import remove_duplicate_substrings
from starsieve.llm.simhash import drop_near_duplicates
from starsieve.llm.toxicity import drop_toxic
from starsieve.plans.stages import run_stages
from starsieve.sources.inputs import read_table, repartition_small_input
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.scratch import run_materialized_steps


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(
        repartition_small_input(docs), jobs.read_severity_model(spark, sf_dir)
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that appear in an earlier document.

    Modified documents have ``n_chars`` recomputed and are dropped if they become empty.
    """
    spans_col = f"{max(docs.columns, key=len)}_removed"
    deduped = remove_duplicate_substrings(docs, min_bytes=50, spans=spans_col)
    is_unchanged = F.size(deduped[f"`{spans_col}`"]) == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.where(is_unchanged | (F.col("text") != "")).drop(spans_col)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into numbered sequences of token ids, bucketed by length."""
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    return bucket_by_length(
        tokenize_and_split(docs, tokenizer_path, jobs.END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared folder."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_materialized_steps(read_table(spark, sf_dir, "documents"), steps)


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Run the pipeline, writing each stage's output and row counts to ``out_dir`` by stage name.

    An interrupted run resumes from the first incomplete stage.
    """
    out = OutputFolder(spark, out_dir)

    def run_stage(index: int) -> None:
        name, stage = STAGES[index]
        if index:
            docs = out.read_parquet(STAGES[index - 1][0])
        else:
            docs = read_table(spark, sf_dir, "documents")
        result = out.write_parquet(name, stage(spark, docs, sf_dir))
        out.write_report(
            f"reports/{name}", {"rows_in": docs.count(), "rows_out": result.count()}
        )

    stages = {name: partial(run_stage, index) for index, (name, _) in enumerate(STAGES)}
    run_stages(out.root / "runs", stages)
    return out.read_parquet(STAGES[-1][0])
