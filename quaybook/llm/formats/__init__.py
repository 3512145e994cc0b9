"""Binary file formats that tasks read and write."""
