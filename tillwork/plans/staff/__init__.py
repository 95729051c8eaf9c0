"""Employee directory, shift, labour cost and productivity reports."""
