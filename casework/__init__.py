"""casework: Spark jobs for investigation data.

Reports and registers over cases, evidence, suspects, investigators, lab work
and chain of custody; bulk integrity checks that set bad rows aside; and batch
or streaming application of a change feed with audit logs, before-images and
append-only, lock and role rules.
"""
