"""Line numbers of files that are read in many stretches."""

from streamlearn.session import fresh_dir
from streamlearn.sources.text_lines import number_lines


def test_numbers_do_not_depend_on_the_stretches(spark, tmp_path):
    bodies = {"a.txt": [f"{i}, é\r" if i % 7 else "" for i in range(4000)], "b.txt": ["x" * 9000, "", "last one"], "c.txt": []}
    for name, lines in bodies.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    want = {(name, i + 1, line) for name, lines in bodies.items() for i, line in enumerate(lines)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("1500", before):
            spark.conf.set(key, size)
            store = fresh_dir(spark, "test-lines")
            rows = number_lines(spark, str(tmp_path), store).collect()
            assert len(rows) == len(want) and {(r.file.rsplit("/")[-1], r.line_no, r.line) for r in rows} == want
            assert (spark.read.parquet(store).select("file", "stretch").distinct().count() > 10) == (size == "1500")
    finally:
        spark.conf.set(key, before)
