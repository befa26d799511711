"""Streaming versions of the lake's jobs. Results do not depend on batch boundaries or restarts."""
