import hashlib

from lapse.sources.landed import ingest_exports

LANDED, MANIFEST = "path string, content binary", "path string, sha256 string, rows int, columns int"


def test_exports_are_loaded_once_and_typed(spark, tmp_path):
    # Made-up export files: one good, the same content again, one that isn't what the manifest expects.
    good, other = b"tenure,customerID,SeniorCitizen,MonthlyCharges,TotalCharges\n12,A,1.5,20.5, x \n,B,1,abc,\n", b"customerID\nC\n"
    digest = hashlib.sha256(good).hexdigest()
    landed = spark.createDataFrame([("b", bytearray(good)), ("a", bytearray(good)), ("c", bytearray(other))], LANDED)
    manifest = spark.createDataFrame([("a", digest.upper(), 2, 5), ("b", digest, 2, 5), ("c", "00", 1, 1)], MANIFEST)
    for _ in range(2):
        rows = sorted(ingest_exports(landed, manifest, str(tmp_path)).collect(), key=lambda r: r["line"])
        assert [(r["path"], r["line"], r["customerID"], r["tenure"], r["SeniorCitizen"], r["MonthlyCharges"], r["TotalCharges"]) for r in rows] == [
            ("a", 1, "A", 12, None, 20.5, " x "), ("a", 2, "B", None, 1, None, "")
        ]
        assert {r["source_sha256"] for r in rows} == {digest}
    assert {(r["path"], r["status"]) for r in spark.read.parquet(str(tmp_path / "quarantine" / "*")).collect()} == {("c", "digest_mismatch")}
