FROM ${staff_rating}
