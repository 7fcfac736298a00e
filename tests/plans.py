"""Looking into physical plans."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Exchange(NamedTuple):
    """The columns that a shuffle carries, and the text of the plan below it."""

    columns: set[str]
    below: str


def find_scan_exchanges(rows: DataFrame) -> list[Exchange]:
    """The shuffles that read files, with no other shuffle in between."""
    found = []
    waiting = [rows._jdf.queryExecution().executedPlan().initialPlan()]
    while waiting:
        node = waiting.pop()
        waiting += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            below = node.child().toString()
            if "FileScan" in below and "- Exchange" not in below:
                found.append(Exchange(set(node.schema().fieldNames()), below))
    return found
