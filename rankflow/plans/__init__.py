"""End-to-end plans: the daily rankings, their comparison, the stored daily
batch, data-quality checks and the run configuration of the jobs."""
