"""Reports, report suites, batch jobs and the decode pipeline."""
