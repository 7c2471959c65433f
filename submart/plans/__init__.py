"""Multi-step jobs that write to a target: warehouse loads and the outputs published from them."""
