import io
import tarfile
import zipfile

import pyarrow as pa

from larder.sources import archives


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _tar(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_expand_archives(spark):
    # Made-up archives: image members, a non-image member and a corrupt archive.
    rows = [("/a/one.zip", _zip({"x/pie.JPG": b"\xff\xd8abc", "notes.txt": b"hi", "tart.png": b"\x89PNG"})),
            ("/a/two.tar", _tar({"dir/stew.jpeg": b"\xff\xd8zz", ".DS_Store": b"junk"})),
            ("/a/bad.zip", b"not an archive at all")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = archives.expand_archives(df).collect()
    ok = sorted((r.archive_path, r.member, r.file_name, r.length) for r in got if r.error is None)
    assert ok == [("/a/one.zip", "tart.png", "tart.png", 4), ("/a/one.zip", "x/pie.JPG", "pie.JPG", 5),
                  ("/a/two.tar", "dir/stew.jpeg", "stew.jpeg", 4)]
    bad = [r for r in got if r.error is not None]
    assert len(bad) == 1 and bad[0].archive_path == "/a/bad.zip" and bad[0].member is None


def test_large_archives_are_handed_on_in_parts():
    # Made-up photos of 5 MB each.
    photos = {f"{n}.jpg": bytes([n]) * (5 << 20) for n in range(6)}
    packed = pa.RecordBatch.from_pydict({"path": ["all.zip"], "content": [_zip(photos)]})
    parts = list(archives._expand([packed]))
    assert max(part.column("length").to_numpy().sum() for part in parts) <= 10 << 20
    assert {name: content for part in parts for name, content in zip(*(part.column(c).to_pylist() for c in ("member", "content")))} == photos
