"""Structured Streaming versions of the funnel report, the user profiles and click attribution."""

from adpulse.streaming.jobs import (
    read_log_stream,
    run_area_funnel_stream,
    run_click_attribution_stream,
    run_user_profile_stream,
)

__all__ = ["read_log_stream", "run_area_funnel_stream", "run_click_attribution_stream", "run_user_profile_stream"]
