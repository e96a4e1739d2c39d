"""Models fitted on the marts. Spark scans the data; only weights are collected to the driver."""
