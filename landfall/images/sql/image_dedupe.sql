-- Each distinct row of the policy image with its copies.
SELECT *, count(*) AS copies FROM policy_image GROUP BY ALL
