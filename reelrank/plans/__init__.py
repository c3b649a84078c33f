"""End-to-end jobs that chain operators and models and write their outputs.

Every output is published atomically, so any job can be safely interrupted and rerun.
"""
