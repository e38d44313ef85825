"""Cluster-trace analytics on Spark.

Analyses of a datacenter cluster trace (machine, job and task event logs and
task resource usage) written as lazy DataFrame plans: capacity lost to
maintenance, kill and eviction rates, task placement, requested versus used
resources, machine overcommitment and rescheduling patterns.
"""

__version__ = "0.1.0"
