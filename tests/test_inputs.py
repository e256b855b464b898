import hashlib
import os
import tempfile

import pytest

from shelfcast.errors import ValidationError
from shelfcast.sources.manifest import file_manifest


def test_manifest_covers_files_folders_and_missing_names(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    os.mkdir(os.path.join(folder, "b.parquet"))
    contents = {"a.parquet": b"one", "b.parquet/part-0": b"two", "b.parquet/part-1": b"three", "other.parquet": b"four"}
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    rows = {r["file_name"]: (r["sha256"], r["size_bytes"]) for r in file_manifest(spark, folder, ["a.parquet", "b.parquet", "c.parquet"]).collect()}
    both = ",".join(sorted([digest(b"two"), digest(b"three")]))
    assert rows == {"a.parquet": (digest(b"one"), 3), "b.parquet": (digest(both.encode()), 8), "c.parquet": ("MISSING", None)}
    assert [tuple(r) for r in file_manifest(spark, folder, ["c.parquet"]).collect()] == [("c.parquet", "MISSING", None)]
