import datetime as dt
import io
import zipfile
import zlib

from larder.sources import deliveries


def archive(*files, method=zipfile.ZIP_DEFLATED):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", method) as target:
        for name, content in files:
            target.writestr(name, content)
    return data.getvalue()


def spoiled(data, old, new):
    """The archive with some stored bytes changed on purpose."""
    assert data.count(old) == 1
    return data.replace(old, new)


def test_latest_sound_copy_wins(spark):
    """Made-up archives: replaced, damaged and repeated photos."""
    day = [dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc) for n in (1, 2, 3)]
    rows = [
        (7, day[0], archive(("a/x.jpg", b"old"), ("a/y.PNG", b"y"), ("notes.txt", b"no"), ("a/empty.jpeg", b""), ("d.jpg/", b""))),
        (5, day[1], archive(("a/x.jpg", b"new"), ("A/x.jpg", b"other case"), ("a/.hidden é.jpg", b"h"))),
        (6, day[1], archive(("twice.jpg", b"first"), ("twice.jpg", b"second"))),
        (4, day[1], archive(("twice.jpg", b"smaller id"))),
        (8, day[2], spoiled(archive(("a/x.jpg", b"broken bytes"), ("z.jpg", b"fine"), method=zipfile.ZIP_STORED), b"broken", b"BROKEN")),
        (1, day[2], archive(("a/y.PNG", b"lost"))[:-30]), (2, day[2], b""), (3, day[2], None)]
    archives = spark.createDataFrame(rows, "archive_id long, delivered_at timestamp, content binary")
    unpacked = deliveries.unpack_deliveries(archives.repartition(3))
    found = {r.path: (r.file_name, r.archive_id, r.length, bytes(r.content)) for r in deliveries.latest_photos(unpacked).collect()}
    assert found == {
        "a/x.jpg": ("x.jpg", 5, 3, b"new"), "A/x.jpg": ("x.jpg", 5, 10, b"other case"), "a/y.PNG": ("y.PNG", 7, 1, b"y"),
        "a/empty.jpeg": ("empty.jpeg", 7, 0, b""), "a/.hidden é.jpg": (".hidden é.jpg", 5, 1, b"h"),
        "twice.jpg": ("twice.jpg", 6, 6, b"second"), "z.jpg": ("z.jpg", 8, 4, b"fine")}
    assert sorted((r.archive_id, r.path) for r in deliveries.damaged(unpacked).collect() if r.error) == [
        (1, None), (2, None), (3, None), (8, "a/x.jpg")]


def test_one_archive_is_unpacked_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these photos are tiny
    files = [(f"{i}.jpg", bytes([i]) * 50) for i in range(200)]
    archives = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), archive(*files))], "archive_id long, delivered_at timestamp, content binary")
    try:
        unpacked = deliveries.unpack_deliveries(archives)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert unpacked.count() == 200 and len(unpacked.inputFiles()) > 1
    assert {(r.path, bytes(r.content)) for r in deliveries.latest_photos(unpacked).collect()} == set(files)


def test_unpacking_checks_the_bytes():
    assert deliveries.unpack(b"abc", zipfile.ZIP_STORED, zlib.crc32(b"abc")) == b"abc"
