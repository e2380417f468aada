"""What jobs need from the cluster: a session, its file system, scratch space and threads."""
