"""Storage layer: scratch tables on the cluster's shared storage, and committed outputs."""
