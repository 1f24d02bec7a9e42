"""One plan per step of the forecasting pipeline, each exposing that step's output.

Use them to trace an unexpected value to the step that produced it, or as short examples of each
operator. Production runs use the jobs, which combine these steps.
"""
