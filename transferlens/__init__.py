"""Reports on GP2GP patient-record transfers between GP practices, built on Spark.

Subpackages:

- ``functions``: column builders (error lists, hour labels, SLA bands, text).
- ``operators``: table operators the reports are composed of.
- ``sources``: reading transfer tables and daily transfer files.
- ``sinks``: the published CSV dialect, report paths and run manifests.
- ``plans``: reporting windows, report requests, the four reports and the job.
- ``streaming``: continuous ingest and a continuously maintained run metric.
- ``models``: a technical-failure risk model.
"""
