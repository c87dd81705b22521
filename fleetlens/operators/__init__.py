"""DataFrame operators, grouped by the kind of fleet data they work on."""
