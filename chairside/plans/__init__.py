"""End-to-end jobs that read an input location and publish an output. Each is safe to interrupt and rerun."""
