"""Keeping the stored daily rankings current while their inputs arrive as streams."""

from rankflow.streaming.rankings import (
    RankingStream,
    footrule_stream,
    placement_stream,
    sales_stream,
)

__all__ = ["RankingStream", "footrule_stream", "placement_stream", "sales_stream"]
