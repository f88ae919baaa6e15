"""Per-category JSON-lines exports: reading and ingesting them."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from recflow.operators import catalog as C
from recflow.plans.ingest import ingest_exports
from recflow.sources.files import TableFolder, read_products
from recflow.sources.schemas import CATALOG_SCHEMA, RATING_SCHEMA
from recflow.sources.store import TableStore


def test_string_or_list_fields(spark, scratch):
    folder = tempfile.mkdtemp(prefix="json-", dir=scratch)
    path = os.path.join(folder, "meta.json")
    records = [{"asin": "A", "title": "Amp", "image": "a.jpg", "description": ["x", "y"]},
               {"asin": "B", "title": "Bow", "image": ["b1.jpg", "b2.jpg"], "description": "z"},
               {"asin": "C", "title": None},
               {"asin": "D", "image": ["d.jpg"], "description": "[NEW] guitar strap"},
               {"asin": "E", "image": "[\"x\"]", "description": []}]
    with open(path, "w") as out:
        out.write("\n".join(json.dumps(r) for r in records))
    rows = {r.asin: r for r in read_products(spark, path, "json", category="music").collect()}
    assert rows["A"].image == ["a.jpg"] and rows["A"].description == ["x", "y"]
    assert rows["B"].image == ["b1.jpg", "b2.jpg"] and rows["B"].description == ["z"]
    assert rows["D"].image == ["d.jpg"] and rows["D"].description == ["[NEW] guitar strap"]
    assert rows["E"].image == ['["x"]'] and rows["E"].description == []
    assert rows["C"].image is None and rows["C"].category == "music"


def test_json_exports_ingest_like_tables(spark, data_root, scratch):
    t = TableFolder(spark, os.path.join(data_root, "sf0.001"))
    reviews, products = t.reviews(), t.products()
    folder = tempfile.mkdtemp(prefix="exports-", dir=scratch)
    exports = {}
    for (category,) in reviews.select("category").distinct().collect():
        rpath = os.path.join(folder, f"{category}_reviews")
        ppath = os.path.join(folder, f"{category}_meta")
        reviews.where(F.col("category") == category).drop("category").write.json(rpath)
        products.where(F.col("category") == category).drop("category").write.json(ppath)
        exports[category] = (rpath, ppath)
    store = TableStore(spark, os.path.join(folder, "store"))
    catalog = ingest_exports(spark, exports, store)
    want = C.ingest_catalog(reviews, products)
    assert sorted(map(tuple, catalog.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)
    assert store.read("ratings", RATING_SCHEMA).count() == reviews.count()
    assert store.read("catalog", CATALOG_SCHEMA).count() == want.count()
