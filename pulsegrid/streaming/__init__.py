"""Structured Streaming helpers: query lifecycle, output modes and progress."""

from pulsegrid.streaming.progress import stream_progress
from pulsegrid.streaming.runner import console_sink, memory_sink, run_stream, stop_all

__all__ = ["console_sink", "memory_sink", "run_stream", "stop_all", "stream_progress"]
