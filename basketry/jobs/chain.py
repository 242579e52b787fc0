"""Resumable pipeline that runs the preparation, mining and comparison stages."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from basketry.functions.thresholds import validate_min_support
from basketry.jobs.mining import compare_with_saved, report_active_itemsets
from basketry.jobs.preparation import prepare_edges
from basketry.sources.edge_csv import read_exported_edges
from basketry.sources.lines import fingerprint_files
from basketry.sources.stored import CommitLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineOutputs:
    """Output directories of a pipeline run."""

    pairs: str
    quarantine: str
    report: str
    saved: str
    comparison: str


def run_chain(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    state: str,
    more_than: int,
    support: int,
    output_path: str,
    *,
    num_partitions: int | None = None,
) -> PipelineOutputs:
    """Build one state's report, saved itemsets and miner comparison from raw JSON lines.

    A stage under ``output_path`` is reused only if it completed with the same input files and
    parameters. Otherwise it is recomputed in a new directory.
    """
    validate_min_support(support)
    commit_log = CommitLog(spark, output_path)
    preparation_params = {
        "businesses": fingerprint_files(spark, business_path),
        "reviews": fingerprint_files(spark, review_path),
        "state": state,
    }
    mining_params = {**preparation_params, "more_than": more_than, "support": support}

    def prepare(stage_dir: str) -> None:
        paths = {
            "output_path": f"{stage_dir}/pairs",
            "quarantine_path": f"{stage_dir}/quarantine",
        }
        prepare_edges(spark, business_path, review_path, state, **paths)

    prep_dir = commit_log.once("preparation", preparation_params, prepare)
    pairs_path = f"{prep_dir}/pairs"

    def mine(stage_dir: str) -> None:
        paths = {
            "output_path": f"{stage_dir}/report",
            "saved_path": f"{stage_dir}/saved",
        }
        report_active_itemsets(
            spark, more_than, support, pairs_path, read=read_exported_edges, **paths
        )

    mining_dir = commit_log.once("mining", mining_params, mine)
    saved_path = f"{mining_dir}/saved"

    def compare(stage_dir: str) -> None:
        options = {"num_partitions": num_partitions, "read": read_exported_edges}
        compare_with_saved(
            spark, more_than, support, pairs_path, saved_path, stage_dir, **options
        )

    comparison_dir = commit_log.once("comparison", mining_params, compare)
    outputs = PipelineOutputs(
        pairs_path,
        f"{prep_dir}/quarantine",
        f"{mining_dir}/report",
        saved_path,
        comparison_dir,
    )
    for name, path in asdict(outputs).items():
        logger.info("%s: %s", name, path)
    return outputs
