"""The orders pipeline: from the operational store through raw and bronze to the silver star schema."""
