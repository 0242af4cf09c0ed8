"""Jobs that write to a warehouse. Each publishes atomically and can be rerun if interrupted."""
