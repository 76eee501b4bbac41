"""Revenue, volume and turnaround analytics built on the monthly reconciliation."""
