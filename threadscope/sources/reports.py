"""Read and write the summary metrics of a job run."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from threadscope.sources.files import read_text_file, write_note

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, output_dir: str, **metrics: Any) -> None:
    """Log the metrics and write them to ``report.json`` in the job's output directory."""
    log.info("%s: %s", output_dir, metrics)
    write_note(spark, f"{output_dir}/report.json", json.dumps(metrics, indent=2) + "\n")


def read_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    return json.loads(read_text_file(spark, f"{output_dir}/report.json"))
