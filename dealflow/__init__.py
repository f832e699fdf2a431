"""dealflow: Spark DataFrame operators for records that move through ordered stages.

The package turns a topic of deal events into a raw log, a cleaned and quality-flagged
event log, a type 2 deal history, a stage-transition fact, a daily snapshot and summary
marts (conversion funnel, stage velocity, owner performance, revenue forecast), with
data-quality checks between the steps. Every operator is a function from DataFrames to a
DataFrame built from Spark built-ins, so Catalyst plans and distributes the work.
"""

from dealflow.model import DEFAULT_MODEL, StageModel

__all__ = ["DEFAULT_MODEL", "StageModel"]
