import numpy as np
from pyspark.sql import functions as F

from larder.operators import images as img


def pixels(spark, rows):
    return spark.createDataFrame(rows, "image_id long, path string, height int, width int, channels int, data binary")


def test_preprocess_golden(spark):
    # Made-up pixel buffers, intact and broken.
    rgb = bytes([0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110])  # 2x2 RGB
    gray = bytes([0, 255])  # 1x2 grayscale
    rgba = bytes([1, 2, 3, 4])  # 1x1 RGBA
    df = pixels(spark, [(1, "a", 2, 2, 3, rgb + b"extra"), (2, "b", 1, 2, 1, gray), (3, "c", 1, 1, 4, rgba),
                        (4, "d", 2, 2, 3, rgb[:5]), (5, "e", 1, 1, 2, b"xx"), (6, "f", 1, 1, 3, None)])
    out = {r.image_id: r for r in img.preprocess_images(df).collect()}
    a = np.array(out[1].data, dtype=np.float32).reshape(224, 224, 3)
    scaled = (np.arange(256) / 127.5 - 1).astype(np.float32)
    assert np.array_equal(a[0, 0], scaled[[0, 10, 20]]) and np.array_equal(a[223, 223], scaled[[90, 100, 110]])
    assert np.array_equal(a[111, 112], scaled[[30, 40, 50]]) and np.array_equal(a[112, 111], scaled[[60, 70, 80]])
    b = np.array(out[2].data).reshape(224, 224, 3)
    assert np.all(b[:, :112] == scaled[0]) and np.all(b[:, 112:] == scaled[255])
    c = np.array(out[3].data).reshape(224, 224, 3)
    assert np.all(c[:, :, 0] == scaled[1]) and np.all(c[:, :, 2] == scaled[3])
    for bad in (4, 5, 6):
        assert out[bad].error is not None and not any(out[bad].data)
    assert all(out[i].error is None for i in (1, 2, 3))


def test_small_photo_files_keep_all_cores_busy(spark, tmp_path):
    # Made-up one-pixel photos in six small files, which Spark reads in fewer tasks than there are cores.
    rows = spark.range(240, numPartitions=6).selectExpr(
        "id AS image_id", "1 AS height", "1 AS width", "1 AS channels", "X'07' AS data")
    rows.write.parquet(str(tmp_path / "pixels"))
    tensors = img.preprocess_images(spark.read.parquet(str(tmp_path / "pixels")))
    shares = [r["count"] for r in tensors.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 240 and max(shares) <= 240 / spark.sparkContext.defaultParallelism
