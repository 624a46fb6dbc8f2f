"""Jobs that process the delivered used-car import workbooks."""
