"""Structured Streaming jobs for incoming workbooks and corrections.

Corrections arrive days late and out of order, and none may be dropped, so no job uses a
watermark. Each job produces the same tables regardless of micro-batch boundaries.
"""
