"""Text reports. Each is a directory whose files, concatenated in name order, form the text::

Candidates:
('100'),('101'),('98')

('100', '101')

Frequent Itemsets:
('100'),('101')
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, to_json, when

from basketry.functions.itemsets import format_itemset_line
from basketry.sources import files

# Report consumers depend on these exact strings.
CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"
COMPARISON_LABELS = ("Task2", "Task3", "Intersection")

_BLANK_LINE = "\n\n"


def write_itemset_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write the two-section report of a SON run to a new directory."""
    write_sections({CANDIDATES_HEADING: candidates, FREQUENT_HEADING: frequent}, path)


def write_sections(sections: Mapping[str, DataFrame], path: str) -> None:
    """Write each heading, followed by its ``(itemset, k)`` rows as one line per itemset size.

    A line can be far too long for one row or task, so each itemset is written as its own row,
    prefixed with its separator. The text writer ends every row with ``lineSep``, which is used
    here for the itemset's closing parenthesis.
    """
    all_itemsets = reduce(
        DataFrame.unionByName,
        (
            itemsets.select(lit(index).alias("section"), "k", "itemset")
            for index, itemsets in enumerate(sections.values())
        ),
    )
    # Safe to collect: one row per report line, bounded by the itemset sizes in each section.
    row_key = to_json(struct("section", "itemset"))
    line_starts = all_itemsets.groupBy("section", "k").agg(
        F.min("itemset").alias("itemset")
    )
    line_starts = sorted(line_starts.select("section", "k", row_key).collect())

    separator = when(~row_key.isin([key for _, _, key in line_starts]), ",")
    pending_headings = ""
    for index, heading in enumerate(sections):
        pending_headings += f"{_BLANK_LINE if index else ''}{heading}\n"
        if first_key := next(
            (key for section, _, key in line_starts if section == index), None
        ):
            separator = separator.when(row_key == first_key, pending_headings)
            pending_headings = ""
    (
        all_itemsets.orderBy("section", "k", "itemset")
        .select(
            concat(
                separator.otherwise(_BLANK_LINE),
                lit("("),
                format_itemset_line("itemset"),
            )
        )
        .write.text(path, lineSep=")")
    )
    if pending_headings:
        files.publish_small_file(
            all_itemsets.sparkSession, f"{path}/part-end.txt", pending_headings
        )


def write_comparison(
    summary: DataFrame, path: str, labels: Sequence[str] = COMPARISON_LABELS
) -> DataFrame:
    """Write a ``(n_left, n_right, n_common)`` row as three ``label,count`` rows and return them."""
    labelled = summary.select("n_left", "n_right", "n_common").toDF(*labels)
    labelled.unpivot([], list(labels), "label", "count").write.csv(path)
    return summary.sparkSession.read.csv(path, "label string, count bigint")
