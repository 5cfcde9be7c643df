"""GeoJSON files by path, and the geometry functions for SQL, on small made-up maps."""

import gzip
import json

import pytest
from lakeloom.sources import geojson

SQUARE = [[155000, 463000], [156000, 463000], [156000, 464000], [155000, 464000], [155000, 463000]]


def collection(*features, **members):
    return {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": p, "geometry": g} for p, g in features], **members}


@pytest.fixture
def folder(tmp_path):
    """Files of several layouts, two of them unreadable or empty."""
    rd = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::28992"}}
    first = collection(({"GM_NAAM": "Ee"}, {"type": "Polygon", "coordinates": [SQUARE]}), ({"GM_NAAM": "Ee"}, None), crs=rd)
    second = collection(({"GM_NAAM": "Ee"}, {"type": "MultiPolygon", "coordinates": [[[[x + 2000, y] for x, y in SQUARE]]]}), ({"GM_NAAM": "Oo"}, {"type": "Point", "coordinates": [1, 2]}), ({"GM_NAAM": None}, None))
    (tmp_path / "a.geojson").write_text(json.dumps(first, indent=2))
    (tmp_path / "sub").mkdir()
    with gzip.open(tmp_path / "sub" / "b.geojson.gz", "wt") as f:
        f.write(json.dumps(second))
    (tmp_path / "broken.geojson").write_text('{"type": "FeatureCollection", "features": [')
    (tmp_path / "none.geojson").write_text(json.dumps(collection()))
    return tmp_path


def by_file(rows):
    parsed = lambda text: json.loads(text or "null")
    return {(r.file_path.rsplit("/", 1)[1], r.feature_ordinal): (r.collection_type, r.crs_name, parsed(r.properties), parsed(r.geometry_json)) for r in rows}


def test_files_and_table_give_the_same_features(spark, folder):
    files = {p.name: p for p in folder.rglob("*") if p.is_file()}
    texts = [(f"x/{name}", gzip.open(p, "rt").read() if name.endswith("gz") else p.read_text()) for name, p in files.items()]
    table = geojson.features(spark.createDataFrame(texts, "file_path string, body string")).collect()
    read = geojson.read_features(spark, str(folder)).collect()
    assert by_file(read) == by_file(table) and len(read) == 5


def test_a_stream_takes_each_file_once(spark, folder, tmp_path_factory):
    out = tmp_path_factory.mktemp("stream")

    def take():
        stream = geojson.read_features(spark, str(folder), streaming=True, max_files=1)
        stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).format("parquet").start(f"{out}/features").awaitTermination()
        return spark.read.parquet(f"{out}/features").count()

    assert take() == 5 and take() == 5
    (folder / "late.geojson").write_text(json.dumps(collection(({}, None))))
    assert take() == 6
