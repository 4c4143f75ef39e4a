"""flowsentry: intrusion-detection data work on labelled network-flow tables,
written as Spark DataFrame jobs.

Modules:

* ``sources``   - readers for flow exports, scoring requests, saved reports and fitted state
* ``functions`` - shared column expressions (numeric parsing, hashing, detector maths)
* ``operators`` - DataFrame-to-DataFrame steps: cleaning, profiling, features,
  sampling, windows, detectors, metrics, synthetic attacks
* ``plans``     - end-to-end jobs over a data folder, one function per query
* ``streaming`` - Structured Streaming scorers
"""
