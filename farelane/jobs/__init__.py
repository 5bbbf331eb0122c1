"""Job entry points that read inputs, run a plan and write the result. Write failures always propagate."""
