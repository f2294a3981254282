"""Filter a stream of face candidates by confidence and convert the boxes to pixel coordinates."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.detections import filter_confident_faces, to_pixels
from quadrant.sources.workspace import checkpointed
from quadrant.streaming.job import StreamJob

_SCHEMA = "image_id bigint, det_id bigint, confidence float, px0 int, py0 int, px1 int, py1 int"


class DetectionStream(StreamJob):
    """Appends deduplicated high-confidence boxes. ``sizes`` is a static table of image dimensions.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. It holds
    only the keys of high-confidence boxes.
    """

    def __init__(self, spark: SparkSession, folder: str, sizes: DataFrame):
        super().__init__(spark, folder)
        self.sizes = sizes
        self._boxes = self.table("boxes", _SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_confident_faces(stream_df).dropDuplicates(["image_id", "det_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint so the stateful plan executes exactly once, even for a replayed batch.
        self._boxes.write(to_pixels(checkpointed(batch_df), self.sizes), batch_id)

    def read(self) -> DataFrame:
        return self._boxes.read()
