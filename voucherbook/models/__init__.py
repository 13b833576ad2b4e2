"""Statistical models fitted on distributed aggregates. Only a few parameters are collected to the driver."""
