"""End-to-end jobs. Each reads its input, writes its output and reports the result. All are safe to rerun."""
