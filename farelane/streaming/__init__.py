"""Live tables maintained by Structured Streaming.

Events can arrive weeks late and must not be dropped, so no watermarks are used. Running aggregates
per route-day or per device are small and stay in Spark's state store. State that grows with event volume
is stored in a table partitioned by week instead, and a micro-batch touches only the partitions it has rows in.

Each `start_*` function takes a streaming DataFrame and an output table path, checkpoints to
`<path>/progress`, and resumes from that checkpoint on restart.
"""
