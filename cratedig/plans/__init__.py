"""Plans that tie feeds, operators and sinks together into runnable jobs."""
