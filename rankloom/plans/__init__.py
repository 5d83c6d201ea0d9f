"""Jobs: compositions of operators over whole dumps, saved snapshots and anchor logs."""
