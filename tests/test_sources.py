"""File sources: binding by header, byte-order marks, line ends, archives, manifest.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pricetrail.profile import SOURCE_HEADER
from pricetrail.sources.manifest import pending_sources, read_manifest_json

HEADER = list(SOURCE_HEADER)
ROW = ["SE", "SP", "SANTOS", "POSTO", "11.111.111/0001-11", "RUA", "1", None, "CENTRO", "11000-000",
       "GASOLINA", "04/01/2021", "5,10", "4,20", "R$ / litro", "RAIZEN"]


def line(values, sep=";"):
    return sep.join("" if v is None else v for v in values)


def swapped(values):
    out = list(values)
    out[12], out[13] = out[13], out[12]
    return out


def _archive(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8"))
    return buffer.getvalue()


def test_manifest_and_pending_sources(spark, tmp_path):
    manifest = {
        "2022_02": {"path": "https://example.org/ps-2022-02.CSV", "name": "sh_2022_02.csv"},
        "2022_01": {"path": "https://example.org/latest.zip", "name": "sh_2022_01.csv"},
        "2021_02": {"path": "https://example.org/ps-2021-02.csv", "name": "sh_2021_02.csv"},
    }
    (tmp_path / "manifest.json").write_text(json.dumps(manifest), encoding="utf-8")
    entries = read_manifest_json(spark, str(tmp_path / "manifest.json"))
    assert [(r.ordinal, r.period) for r in entries.orderBy("ordinal").collect()] == [
        (0, "2022_02"), (1, "2022_01"), (2, "2021_02")
    ]
    landed = spark.createDataFrame([("sh_2021_02.csv",)], "name string")
    pending = {(r.name, r.format) for r in pending_sources(entries, landed).collect()}
    assert pending == {("sh_2022_02.csv", "csv"), ("sh_2022_01.csv", "zip")}
    odd = spark.createDataFrame([(3, "2020_01", "https://example.org/x.xlsx", "sh_2020_01.csv")], entries.schema)
    with pytest.raises(Exception, match="unsupported source format"):
        pending_sources(odd, landed).collect()
