"""Column expressions for codes, dates and times. All are built in and ignore the time zone."""
