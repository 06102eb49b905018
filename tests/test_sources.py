"""File ingestion on small landing folders the tests write.

The files are made up for the test: two CSV drops with padding, an empty
field and a quoted comma, a drop whose header swaps two columns, and JSON
drops where a later file brings a new field.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from riskflow.sources import  tables

HEADER = "transaction_id,amount,channel\n"


def _csv(folder: str, name: str, body: str, header: str = HEADER) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(header + body)


def test_replaced_table_readers_see_whole_versions(spark):
    root = tempfile.mkdtemp(prefix="replace-")
    tables.replace_table(spark.range(3), f"{root}/t")
    tables.replace_table(spark.range(5), f"{root}/t")
    assert tables.read_snapshot(spark, f"{root}/t").count() == 5
