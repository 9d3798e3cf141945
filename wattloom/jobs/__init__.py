"""Jobs that write output: reports, file cleaning, dashboard publishing and table maintenance."""
