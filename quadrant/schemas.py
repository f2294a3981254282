"""Sky catalog column layout and input table schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CatalogLayout:
    """The ID, measurement and label columns of a binary classification catalog.

    ``header`` overrides the column names and types for files that do not follow the default
    layout: integer IDs, then measurements, then the class column.
    """

    ids: tuple[str, ...]
    measurements: tuple[str, ...]
    class_column: str = "obj_type"
    negative_class: str = "galaxy"
    positive_class: str = "star"
    sentinel_columns: tuple[str, ...] = ("rowv", "colv")
    sentinel: int = -9999
    header: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> str:
        if not self.ids:
            raise ValueError("this job needs a column that identifies an object")
        return self.ids[0]

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.ids + self.measurements

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def types(self) -> dict[str, str]:
        return dict(self.header) or (
            dict.fromkeys(self.ids, "bigint")
            | dict.fromkeys(self.measurements, "double")
            | {self.class_column: "string"}
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


SKY = CatalogLayout(
    ids=("objid", "run", "camcol", "field"),
    measurements=tuple(
        "ra decl rowv colv mag_u mag_g mag_r mag_i mag_z psf_g psf_r psf_i flux_r "
        "petro_g petro_r exp_rad exp_ab stokes_q stokes_u exposure".split()
    ),
)

SPANS_TYPE = "array<struct<y: int, x0: int, x1: int>>"

TABLE_SCHEMAS = {
    "sky_objects": SKY.schema,
    "sky_csv_lines": "file_name string, line_no bigint, line string, arrived_at timestamp",
    "scored_objects": (
        "objid bigint, run bigint, scenario string, model string, "
        "actual double, score double, prediction double"
    ),
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string",
    "book_lines": "book_id bigint, line_no bigint, line string",
    "pair_lines": "folder string, file_name string, line_no bigint, line string",
    "image_files": (
        "image_id bigint, url string, fetched_at timestamp, width int, height int, content binary"
    ),
    "image_requests": (
        "request_id bigint, requested_at timestamp, menu_option int, image_url string, "
        "output_name string, status_code int, duration_ms bigint, payload binary"
    ),
    "face_candidates": (
        "image_id bigint, det_id bigint, class_id int, confidence float, "
        "x0 float, y0 float, x1 float, y1 float"
    ),
    "cascade_windows": "image_id bigint, x int, y int, w int, h int",
    "segment_masks": f"image_id bigint, model string, mask_id bigint, area int, spans {SPANS_TYPE}",
    "picture_models": "model_id bigint, model string, content binary",
    "cascade_stumps": (
        "cascade_id bigint, stage int, stump_no int, "
        "rects array<struct<x: int, y: int, w: int, h: int, weight: int>>, "
        "threshold double, vote_below double, vote_above double"
    ),
    "up_samples": "ts timestamp, job string, instance string, up double, received_at timestamp",
    "health_checks": (
        "ts timestamp, backend string, server_name string, ok boolean, received_at timestamp"
    ),
}
