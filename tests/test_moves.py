"""Raw tables moved through files arrive exactly."""

import glob
from pathlib import Path

import pytest

from facetwork.sources import move
from facetwork.sources.move import move_table, read_lines_files
from facetwork.sources.tables import RAW_PRODUCT_COLUMNS
from tests.helpers import raw_products_df

# Values that careless file formats change; made up for the test.
ODD = ["007", "1.0", "a,b", 'say "x"', "back\\slash", "two\nlines", "cr\r\nlf", "  space  ", "ünï 😀", "NA", "null", "\\", '"', "#x", "\t"]


def _products(spark):
    return raw_products_df(spark, [{"product_id": str(i), "product_name": v, "sku": None if i % 2 else ""} for i, v in enumerate(ODD * 2)])


def test_moved_table_is_unchanged(spark, scratch):
    df = _products(spark)
    row = move_table(df, "products", scratch, part_size=7).first()
    assert tuple(row) == ("products", len(ODD) * 2, len(ODD) * 2, len(ODD) * 2, "OK")
    rows = lambda d: sorted(map(str, d.select(*RAW_PRODUCT_COLUMNS).collect()))
    assert rows(spark.read.parquet(f"{scratch}/products")) == rows(df)
    assert len(glob.glob(f"{scratch.replace('file:', '')}/staging/products/incoming/*.jsonl.gz")) >= 5
    assert tuple(move_table(df.limit(0), "products", f"{scratch}/none").first()) == ("products", 0, 0, 0, "OK")


def test_bad_line_rejects_its_file(spark, scratch):
    for name, lines in {"good": ['{"product_id":"1"}'], "bad": ['{"product_id":"2"}', '{"other":1}']}.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    got = read_lines_files(spark.read.text([f"{scratch}/good", f"{scratch}/bad"]), "products").collect()
    assert [r.product_id for r in got] == ["1"]


def test_a_stopped_move_goes_on(spark, scratch, monkeypatch):
    df = _products(spark)
    whole = lambda: sorted(map(str, spark.read.parquet(f"{scratch}/products").select(*RAW_PRODUCT_COLUMNS).collect()))
    # Stops after the files are written, with one renamed and a half-written table.
    monkeypatch.setattr(move, "read_lines_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        move_table(df, "products", scratch, part_size=7)
    monkeypatch.undo()
    incoming = Path(scratch.replace("file:", "")) / "staging" / "products"
    moved = next((incoming / "incoming").glob("*.jsonl.gz"))
    back = next(incoming.glob("incoming-parts/version=*"))
    moved.rename(back / (moved.name.removesuffix(".jsonl.gz") + ".json.gz"))
    (Path(scratch.replace("file:", "")) / "products" / "version=000001").mkdir(parents=True)
    want = ("products", len(ODD) * 2, len(ODD) * 2, len(ODD) * 2, "OK")
    assert tuple(move_table(df, "products", scratch, part_size=7).first()) == want
    assert whole() == sorted(map(str, df.select(*RAW_PRODUCT_COLUMNS).collect()))
    assert tuple(move_table(df, "products", scratch, part_size=7).first()) == want
