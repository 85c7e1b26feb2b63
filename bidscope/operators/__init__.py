"""Pure ``DataFrame -> DataFrame`` building blocks of the jobs and reports."""
