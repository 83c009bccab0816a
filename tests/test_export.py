"""Test that large exports are compressed and contain the same lines as uncompressed exports."""

import gzip

from genoframe.plans.variants import storage
from tests.support.compare import assert_matches_sql, read_output_lines


def test_large_export_is_gzipped_by_default(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PLAIN_OBJECTS", 10)
    result_df = storage.variants_export(spark, awkward, output=f"{tmp_path}/packed")
    assert_matches_sql(result_df, "variants_export", awkward)
    storage.variants_export(
        spark, awkward, compression="none", output=f"{tmp_path}/plain"
    )

    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("packed/part-*.json.gz")
    ]
    content = b"".join(map(gzip.decompress, compressed_parts))
    assert sorted(content.decode().splitlines()) == sorted(
        read_output_lines(tmp_path / "plain")
    )
    assert 4 * sum(map(len, compressed_parts)) < len(content)
