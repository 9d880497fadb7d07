"""Reports stored as what each micro-batch adds."""

from streamfold.session import new_work_dir
from streamfold.streaming.batches import batch_folders, batch_writer, fold_updates


def test_merged_and_replayed_batches_add_up_once(spark):
    path, schema = new_work_dir(spark, "sums"), "page string, views long"
    write = batch_writer(path, ["page"], sums=True)
    for batch in [*range(10), 9, 10]:
        write(spark.createDataFrame([("a", 1), (f"p{batch % 2}", 2)], schema).coalesce(1), batch)
    assert len(batch_folders(spark, path)) == 2
    table = fold_updates(spark, path, ["page"], spark.createDataFrame([], schema).schema, sums=True)
    assert {tuple(r) for r in table.collect()} == {("a", 11), ("p0", 12), ("p1", 10)}
