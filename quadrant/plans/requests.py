"""Jobs that dispatch image requests and save their responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.requests import parse_responses, route_requests
from quadrant.sources.workspace import stored


def dispatch_requests(
    requests: DataFrame, files: DataFrame, output_folder: str
) -> DataFrame:
    """Write each handler's request queue to ``outcome=queued/handler=<name>``.

    Rejected requests are written to ``outcome=<reason>``.
    """
    return stored(
        route_requests(requests, files),
        output_folder,
        partition_by=["outcome", "handler"],
    )


def save_responses(requests: DataFrame, output_folder: str) -> DataFrame:
    """Write response images to ``outcome=saved`` and record failures with their error messages.

    Images are stored as table rows with the requested file name in a column, because caller-supplied
    names can collide or attempt path traversal. Returns each image's size and checksum.
    """
    responses = stored(
        parse_responses(requests), output_folder, partition_by=["outcome"]
    )
    return responses.select(
        "request_id",
        "outcome",
        "file_name",
        F.length("picture").cast("bigint").alias("n_bytes"),
        F.md5("picture").alias("checksum"),
    )
